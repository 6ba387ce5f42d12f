"""Models and reports: staging, intermediate, marts and the revenue reports."""
