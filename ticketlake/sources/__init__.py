"""ticketlake.sources"""
