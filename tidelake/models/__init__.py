"""Customer behaviour models, trained on the refined tables with Spark MLlib."""
