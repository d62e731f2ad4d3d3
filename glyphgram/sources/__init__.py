"""Readers and writers: GBK corpus lines, stage tables, stage records, text export."""
