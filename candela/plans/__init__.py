"""End-to-end jobs, each a function of (session, folder of landed tables)."""

import logging

# Jobs report row counts and model figures at level INFO, on stderr unless the application handles its own logs.
_log = logging.getLogger("candela")
if _log.level == logging.NOTSET:
    _log.setLevel(logging.INFO)
if not _log.hasHandlers():
    _log.addHandler(logging.StreamHandler())
