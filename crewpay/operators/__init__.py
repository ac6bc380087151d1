"""Relational building blocks, one module per area: dimensions, roster,
shares, shrinkage, crediting, campaigns, payroll and change feeds. Each
function takes DataFrames and returns a DataFrame; none reads or writes."""
