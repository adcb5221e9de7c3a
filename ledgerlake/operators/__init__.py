"""DataFrame operators: cleaning, marts, incremental loads, checks, run-log analysis, audits."""
