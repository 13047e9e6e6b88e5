"""Lazy DataFrame definitions of the two marts and their intermediate relations."""
