"""Spark jobs that migrate, repair and audit the tables of a multi-company accounting
database around a version upgrade.

``sources`` reads and writes tables, ``functions`` holds column expressions,
``operators`` the table-level operations, ``plans`` the upgrade's jobs per area and
the upgrade runner, and ``streaming`` the jobs that keep results current while
rows arrive.
"""
