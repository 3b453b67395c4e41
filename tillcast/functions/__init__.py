"""Reusable column expressions. Each defines a single business rule, and all run in the JVM."""
