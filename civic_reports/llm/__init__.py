"""Operators for preparing text corpora: scoring, deduplication, decontamination, tokens, chat, archives."""
