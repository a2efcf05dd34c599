"""Data quality checks that gate warehouse publishing, and audits for diagnosing feed issues."""
