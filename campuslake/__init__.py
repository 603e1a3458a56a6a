"""campuslake: a Spark-native warehouse for yearly U.S. higher-education feeds.

It cleans and validates raw College Scorecard and IPEDS deliveries, merges
them into an institution dimension and five yearly fact tables, and answers
reports on tuition, loan repayment, admissions, faculty pay and geography,
all as DataFrame jobs.
"""

__version__ = "0.1.0"
