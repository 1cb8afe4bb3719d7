"""The five fraud rules, their variants and the combined fraud report."""
