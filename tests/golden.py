"""A ten-review corpus whose scores were worked out by hand from the rules.

The reviews are made up for the tests.  Reviews 6-9 are the held-out tail
with test_size 0.4; 'neg' is class 0 and 'pos' class 1.
"""

LINES = """music neg 1.txt bad sound , waste of money
books pos 2.txt great story , easy to love
camera neg 3.txt the lens was bad bad bad
camera pos 1.txt great lens , great price
dvd neg 5.txt not a great story
software pos 6.txt easy to use and not bad
music pos 7.txt great price , easy to love , bad bad bad bad bad bad
dvd neg 8.txt waste of money , not a great story
health pos 9.txt love the sound
books pos 10.txt superb""".split("\n")

STOP_WORDS = ["and", "not", "of", "the", "to", "was"]

# config: (V, U, denominators, {review: (score0, score1)}); -inf as float("-inf"), dropped reviews absent
NEG = float("-inf")
EXPECTED = {
    "nb_unigram_unsmoothed": (18, None, (14, 15), {6: (NEG, -14.456542), 7: (-16.527491, NEG), 8: (NEG, NEG), 9: (NEG, NEG)}),
    "nb_bigram_unsmoothed": (20, None, (11, 12), {6: (NEG, NEG), 7: (-10.284728, NEG), 8: (-0.693147, -0.693147)}),
    "nb_unigram": (18, 0, (32, 33), {6: (-19.184978, -16.009232), 7: (-17.328680, -18.899604), 8: (-9.704061, -10.489523), 9: (-4.158883, -4.189655)}),
    "nb_unigram_tfidf": (18, 0, (23.803910, 24.354267), {6: (-18.547929, -16.837914), 7: (-17.205166, -18.425758), 8: (-9.530072, -9.889848), 9: (-3.862997, -3.885854)}),
    "nb_unigram_nostop": (12, 0, (22, 23), {6: (-13.845774, -11.806270), 7: (-10.284728, -11.155683), 8: (-6.182085, -6.270988), 9: (-3.784190, -3.828641)}),
    "nb_unigram_nostop_tfidf": (12, 0, (16.708170, 17.405143), {6: (-13.442412, -12.292913), 7: (-10.048252, -10.946574), 8: (-5.901848, -5.985129), 9: (-3.509045, -3.549913)}),
    "nb_bigram": (20, 5, (36, 37), {6: (-21.095649, -19.873748), 7: (-15.838153, -18.054590), 8: (-7.860185, -7.914983)}),
    "nb_bigram_tfidf": (20, 5, (30.297171, 30.952200), {6: (-20.596475, -19.792818), 7: (-15.873584, -17.484931), 8: (-7.515256, -7.558035)}),
    "nb_bigram_nostop": (13, 4, (24, 25), {6: (-15.484804, -15.401232), 7: (-8.841014, -9.656627), 8: (-3.871201, -3.912023)}),
    "nb_bigram_nostop_tfidf": (13, 4, (21.073692, 21.871302), {6: (-15.294358, -15.185980), 7: (-8.688330, -9.542133), 8: (-3.741173, -3.778323)}),
}

# Gaps of the smoothed single-word count model over rightly / wrongly predicted reviews.
GAPS_RIGHT = {
    0: {"money": -0.032197, "of": -0.032197, "waste": -0.032197, "not": -0.001894, "story": -0.001894, "great": 0.058712},
    1: {"easy": -0.059659, "to": -0.059659, "great": -0.058712, "love": -0.029356, "price": -0.029356, "bad": 0.095644},
}
GAPS_WRONG = {1: {"love": -0.029356, "superb": 0.000947, "sound": 0.032197, "the": 0.032197}}


def rows():
    out = []
    for i, line in enumerate(LINES):
        category, label, source_id, text = line.split(" ", 3)
        out.append((i, category, label, source_id, text))
    return out


def frames(spark):
    reviews = spark.createDataFrame(rows(), "review_id long, category string, label string, source_id string, text string")
    stops = spark.createDataFrame([("golden", w) for w in STOP_WORDS], "list_name string, word string")
    return {"reviews": reviews, "stop_lists": stops}
