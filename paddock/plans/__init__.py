"""Composite jobs and ready-to-run entry points.

``paddock.plans.reports`` holds read-only reports that take a Spark session
and the folder of landed tables; ``paddock.plans.schedule`` and
``paddock.plans.loads`` hold the warehouse jobs; ``paddock.plans.archive`` the
append-only archives.
"""
