"""Readers and writers of donor exports, lookups and CSV exchange files."""
