"""Query plans: staging, marts, reports, ingest and the daily job, built from the operators."""
