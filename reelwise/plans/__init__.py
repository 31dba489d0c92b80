"""End-to-end jobs that read from input paths and write results and reports."""
