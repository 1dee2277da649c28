"""Jobs over a landing folder, and the warehouse load plans."""
