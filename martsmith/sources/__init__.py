"""Readers and writers: CSV exports, warehouse tables, HTML pages and catalog table families."""
