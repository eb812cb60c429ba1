"""Prepare text for language-model training: extract, filter, deduplicate, mix, pack and shard."""
