"""Reading and writing the trip stores."""
