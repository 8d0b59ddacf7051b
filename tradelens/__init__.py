"""Spark jobs over international commodity-trade statistics.

Delivered files are ``;``-separated lines, one reported flow of one commodity by
one country in one year per line.  The package reads them (``sources``), builds
column expressions (``functions``), composes DataFrame operators (``operators``),
runs report and load jobs end to end (``plans``) and keeps results current while
files stream in (``streaming``).
"""
