"""Jobs for preparing text corpora: tokenising, formatting, filtering, deduplicating and packing."""
