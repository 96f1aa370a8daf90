"""Dashboard reports on current and projected certification status."""
