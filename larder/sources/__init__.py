"""Readers and writers: broker feeds, registry tables and the tenant lake."""
