"""End-to-end jobs: training runs with stored stages, reports and checks."""
