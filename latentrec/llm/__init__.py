"""Preparing training text at scale: language, duplicates, mixing, sharding, extraction and tokens."""
