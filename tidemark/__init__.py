"""Incremental dimensional warehouse for customer churn on Spark.

Subpackages: ``functions`` (column expressions: conversion, null-safe comparison,
run clock), ``operators`` (DataFrame-to-DataFrame building blocks: watermarks,
keys, dimensions, type-2 history, facts, quality checks), ``sources`` (source
extracts, CSV landing, table reads), ``plans`` (the warehouse and its jobs) and
``streaming`` (continuous loading of landed folders).
"""
