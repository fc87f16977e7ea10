"""Rent models: a repeatable split, Spark ML feature pipelines, fitting and evaluation."""
