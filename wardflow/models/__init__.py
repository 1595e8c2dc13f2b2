"""Statistical models, trained and applied on the cluster with MLlib and Spark SQL."""
