"""Audits for data issues that the quality gate's checks do not cover."""
