"""Inputs: table scans (Parquet or JDBC in parallel slices), landed location
reports (batch or stream) and request/reply exchanges with remote services."""
