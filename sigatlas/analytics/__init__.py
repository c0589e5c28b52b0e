"""Audits and reports over the exported records of a registry."""
