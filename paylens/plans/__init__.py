"""The analyses, the report and the end-to-end job."""
