"""Audits for data dropped, distorted or missed by permissive ingestion and the KPI definitions."""
