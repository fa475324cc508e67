"""Streaming jobs that incrementally process files added to the tables of a data directory.

Each job takes a :class:`~casewright.streaming.runner.TriggerConfig`. By default it processes all
available files and returns its result; a rerun with the same ``out_dir`` resumes from the
checkpoint. No job uses a watermark, because log rows must be counted however late they arrive.
"""
