"""Structured Streaming jobs: live bars, closed bars from polls, incremental indicators, alerts, exits and scores.

Every job takes a streaming DataFrame (or a source folder), writes to sinks
under paths it is given and keeps its progress in a checkpoint folder, so a
restart continues where it stopped. Rows without a ``symbol`` are clock
heartbeats: they only move event time forward, which closes the last open
bars when a finite feed ends.
"""
