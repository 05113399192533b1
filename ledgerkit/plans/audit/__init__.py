"""Audit: post-load counts, profiles, key and layout checks, and run-log reports."""
