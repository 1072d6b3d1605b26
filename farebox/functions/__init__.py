"""Column expressions: time arithmetic, presence rules, ETA tiers, code labels.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""
