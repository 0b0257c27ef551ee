"""DataFrame-to-DataFrame operators: evaluation, profiling, quality, ledger, versions."""
