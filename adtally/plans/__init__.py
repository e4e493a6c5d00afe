"""Reports and jobs built from the operators: batch reports, analytics, quality listings,
file-to-file jobs and the incremental revenue merge."""
