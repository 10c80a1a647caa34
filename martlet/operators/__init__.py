"""Reusable DataFrame blocks: merges, checks, ranks, division, percentiles, as-of join, samples."""
