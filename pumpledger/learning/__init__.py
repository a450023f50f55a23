"""Statistical models of how stations and retailers set prices."""
