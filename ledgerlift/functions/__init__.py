"""Column expressions: polymorphic references, text clean-up, JSON checks,
case folding and distributed numbering."""
