"""ticketlake.streaming"""
