"""The five dashboard reports and their intermediate stages, as lazy DataFrame transformations."""
