"""Ingest published workbooks into the interim table: typed guides tagged with their source sheet and month."""
