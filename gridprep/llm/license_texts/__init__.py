"""Unmodified standard texts of common public licenses, stored as `<SPDX id>.txt`."""
