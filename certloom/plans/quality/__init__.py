"""Data quality checks for sheets, headings and records, with reports for their owners."""
