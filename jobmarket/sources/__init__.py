"""Readers for the tables and files the pipeline consumes."""
