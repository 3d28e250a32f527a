"""Column expressions shared by the operators: strict JSON fields and UTC time math."""
