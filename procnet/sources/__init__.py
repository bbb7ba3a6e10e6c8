"""Readers and writers: the relational extract, the registry and the stored graph."""
