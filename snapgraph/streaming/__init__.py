"""Structured Streaming jobs that incrementally update tables as input arrives.

Each job keeps its tables and checkpoint in one ``store`` folder, and resumes from there. By
default it processes the available input and stops; given a trigger ``interval`` such as
``"1 minute"`` it keeps running. No job uses a watermark, because input may arrive years late and
must still be processed.
"""
