"""Analyses as DataFrame -> DataFrame functions; parameters default to the documented report settings."""
