"""Where tables come from and where reports go.

tableset (a schema as a name plus table DataFrames), layout (the order
warehouse export), catalog (a snapshot of the live Spark catalog), export
(CSV reports written and read back).
"""
