"""Keeping reports current while transactions arrive as a stream of files."""
