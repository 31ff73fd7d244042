"""Structured Streaming jobs over arriving pay reports and archives.

Every job keeps its progress in a checkpoint folder; a stopped job restarted with the
same checkpoint resumes where it stopped, neither losing nor repeating input rows.
"""
