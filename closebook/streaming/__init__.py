"""Streaming jobs that incrementally update report tables as files arrive.

Each job processes the available data and stops. Rerun it with the same output directory to resume
from its checkpoint, or pass ``every`` to keep it running. Late rows are never dropped, and results
do not depend on arrival order or batch boundaries. ``sql/<job>.sql`` defines each final result.
"""
