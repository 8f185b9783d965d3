"""docfold: keep per-destination document collections current from change logs."""
