"""Jobs that analyze the transmission grid."""
