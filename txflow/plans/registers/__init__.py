"""Reports on the smaller registry datasets: employees, dogs and credit applicants."""
