"""End-to-end batch jobs that read input paths and write results. The CLI runs these."""
