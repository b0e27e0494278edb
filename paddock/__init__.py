"""paddock: a Spark-native motor-racing data warehouse.

Landed extracts of a racing data feed (season calendars, session results,
weather, laps, car telemetry, car positions and race-control messages) are
turned into a typed warehouse with plain DataFrame and Spark SQL operations:
new calendar events are inserted if absent, the races not yet loaded are
selected, their feeds are projected into four fact tables that are replaced by
event key, and each race is flagged loaded last, so every job is safe to rerun.

Sub-packages:

* ``paddock.sources``    - scans of landed feeds and warehouse tables with declared schemas
* ``paddock.functions``  - column expressions (event keys, finite measures, rain flag, text form)
* ``paddock.operators``  - DataFrame -> DataFrame transforms and reports
* ``paddock.warehouse``  - warehouse table creation, replace-by-key writes and flags
* ``paddock.plans``      - the composite jobs (calendar sync, race loads, archives) and
                           ready-to-run entry points that read a folder of landed tables
* ``paddock.streaming``  - Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
