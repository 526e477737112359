"""Runnable jobs: each takes a session and the folder holding the landed tables and returns a
DataFrame. Every job reads the whole tables; none samples or caps them (except the preview and
sample jobs, whose output size is their purpose)."""
