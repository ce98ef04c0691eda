"""Customer base reports: lifecycle counts and groups of related customers."""
