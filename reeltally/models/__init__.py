"""Models of video growth and engagement, trained and applied with Spark ML."""
