"""Labelled games, evaluations and ready-to-run jobs."""
